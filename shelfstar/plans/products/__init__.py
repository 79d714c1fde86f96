"""Entity resolution: match offers that refer to the same product."""
