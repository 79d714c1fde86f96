"""Offer history: SCD Type 2 versions, changes between loads and point-in-time snapshots."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar import schemas
from shelfstar.functions.text import all_matching_labels
from shelfstar.operators.history import build_versions
from shelfstar.operators.joins import join_lookup
from shelfstar.operators.picking import get_latest_rows
from shelfstar.plans.catalogue import observations, extract_shop
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfstar.sources.tables import KeyedTable

VERSIONED_COLUMNS = ("price", "rating", "availability")
COMPARED_COLUMNS = ("availability", "category", "price", "rating", "title", "upc")
HISTORY_SPLIT = datetime(2024, 6, 1, tzinfo=UTC)
MONTH_STARTS = tuple(datetime(2024, month, 1, tzinfo=UTC) for month in (5, 6, 7, 8))
STALE_AFTER = timedelta(days=28)

_HISTORY_SCHEMA = schemas.build_schema(
    book_url=schemas.TEXT,
    version=schemas.INT,
    price=schemas.MONEY,
    rating=schemas.INT,
    availability=schemas.BOOLEAN,
    valid_from=schemas.TIMESTAMP,
    valid_to=schemas.TIMESTAMP,
    is_current=schemas.BOOLEAN,
    observations=schemas.LONG,
)
_OBSERVATION_SCHEMA = schemas.build_schema(
    book_url=schemas.TEXT,
    created_at=schemas.TIMESTAMP,
    id=schemas.LONG,
    **{name: _HISTORY_SCHEMA[name].dataType for name in VERSIONED_COLUMNS},
)


class OfferHistory:
    """SCD Type 2 offer versions and their source observations, stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = KeyedTable(
            spark, f"{folder}/offer_history", _HISTORY_SCHEMA, ["book_url"]
        )
        self._observations = KeyedTable(
            spark,
            f"{folder}/offer_observations",
            _OBSERVATION_SCHEMA,
            ["book_url", "created_at"],
        )

    def read(self) -> DataFrame:
        """Return all stored offer versions."""
        return self._versions.read()

    def extend(self, staged: DataFrame) -> None:
        """Merge staging rows, including late arrivals, and rebuild the affected offers' versions.

        The result matches a full rebuild regardless of how rows are batched, ordered or duplicated.
        """
        with scratch_scope(staged.sparkSession):
            existing = self._observations.read(among=staged).withColumn(
                "known", F.lit(True)
            )
            incoming = staged.select(
                *_OBSERVATION_SCHEMA.names, F.lit(False).alias("known")
            )
            deduplicated = materialize(
                get_latest_rows(
                    existing.union(incoming),
                    ["book_url", "created_at"],
                    ["id", "known"],
                )
            )
            new_observations = deduplicated.where("NOT known")
            if not new_observations.isEmpty():
                affected = deduplicated.join(new_observations, "book_url", "left_semi")
                versions = build_versions(
                    affected, "book_url", "created_at", VERSIONED_COLUMNS
                )
                # Upsert observations last, so a partially written batch is reprocessed on retry.
                for table, rows in (
                    (self._versions, versions),
                    (self._observations, new_observations),
                ):
                    table.upsert(rows, table.next_revision())


def offer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build SCD Type 2 history of each offer's price, rating and availability.

    Loads before ``HISTORY_SPLIT`` are processed first, then the rest. A version stays open until a
    load has different values; an offer missing from a load does not close it.
    """
    staged = read_table(spark, data_dir, "raw_books")
    history = OfferHistory(spark, output_dir or new_scratch_path(spark, "history"))
    is_before_split = F.col("created_at") < HISTORY_SPLIT
    history.extend(staged.where(is_before_split))
    history.extend(staged.where(~is_before_split))
    return history.read()


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers that each shop added, removed or changed between its consecutive loads.

    A crawl covers only some shops, so each shop is compared with its own previous load. Otherwise
    all offers of a skipped shop would be reported as removed.
    """
    staged = read_table(spark, data_dir, "raw_books")
    shop = extract_shop(F.col("book_url")).alias("shop")
    shop_window = Window.partitionBy("shop").orderBy("created_at")
    shop_loads = staged.select(shop, "created_at").distinct()
    shop_loads = shop_loads.withColumns(
        {
            "previous_at": F.lag("created_at").over(shop_window),
            "next_at": F.lead("created_at").over(shop_window),
        }
    )

    # An offer is added if absent from its shop's previous load, and removed if absent from the next.
    offer_window = Window.partitionBy("book_url").orderBy("created_at")
    offer_observations = observations(staged, *COMPARED_COLUMNS).select(
        "*",
        shop,
        F.lag(F.struct("created_at", *COMPARED_COLUMNS))
        .over(offer_window)
        .alias("earlier"),
        F.lead("created_at").over(offer_window).alias("next_seen_at"),
    )
    previous = F.col("earlier")
    price = F.col("price")
    null = F.lit(None)
    current_load_times = (F.col("created_at"), F.col("previous_at"))
    next_load_times = (F.col("next_at"), F.col("created_at"))
    changed_fields = all_matching_labels(
        {name: ~F.col(name).eqNullSafe(previous[name]) for name in COMPARED_COLUMNS}
    )
    upsert_event = F.when(
        previous["created_at"].eqNullSafe(F.col("previous_at")),
        _change_struct(
            "changed", current_load_times, changed_fields, previous["price"], price
        ),
    ).otherwise(_change_struct("added", current_load_times, F.array(), null, price))
    removal_event = F.when(
        ~F.col("next_seen_at").eqNullSafe(F.col("next_at")),
        _change_struct("removed", next_load_times, F.array(), price, null),
    )
    return (
        join_lookup(
            offer_observations,
            materialize(shop_loads),
            ["shop", "created_at"],
            spread_by=["id"],
        )
        .select("shop", "book_url", F.inline(F.array(upsert_event, removal_event)))
        .where(F.isnotnull("previous_at"))
        .where((F.col("change") != "changed") | (F.size("changed_fields") > 0))
    )


def _change_struct(
    change_type: str,
    load_times: tuple[Column, Column],
    changed_fields: Column,
    old_price: Column,
    new_price: Column,
) -> Column:
    return F.struct(
        load_times[0].alias("created_at"),
        load_times[1].alias("previous_at"),
        F.lit(change_type).alias("change"),
        changed_fields.alias("changed_fields"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
    )


def catalogue_as_of(
    spark: SparkSession, data_dir: str, as_of_times: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return point-in-time catalogue snapshots, excluding offers unseen in the prior four weeks.

    Each snapshot uses only rows loaded by its as-of time, so past reports are reproducible.
    """
    created_at = F.col("created_at")
    as_of_columns = [
        F.when((created_at <= as_of) & (created_at > as_of - STALE_AFTER), F.lit(as_of))
        for as_of in as_of_times
    ]
    candidates = read_table(spark, data_dir, "raw_books").select(
        F.explode(F.array(*as_of_columns)).alias("as_of"),
        "book_url",
        "id",
        "title",
        "price",
        "availability",
        "created_at",
    )
    fresh_rows = candidates.where(F.isnotnull("as_of"))
    return get_latest_rows(fresh_rows, ["as_of", "book_url"], ["created_at", "id"])
