"""DataFrame operators: profiling, constraints, cleaning, joins, ranking and table changes."""

from ordermill.operators import (aggregate, changes, clean, constraints, difference, intervals, profile, ranking, relational,
                                 timeline)

__all__ = ["aggregate", "changes", "clean", "constraints", "difference", "intervals", "profile", "ranking", "relational",
           "timeline"]
