"""Column expressions used by the cleaners and reports.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from .dates import lenient_date, strict_iso_timestamp, utc_date
from .formatting import format_percent, format_share
from .scores import all_at_least, symptom_score, symptom_scores
from .text import collapse_whitespace, concat_label, lower_id, title_case_spaces

__all__ = [
    "lenient_date", "strict_iso_timestamp", "utc_date", "format_percent", "format_share",
    "all_at_least", "symptom_score", "symptom_scores", "collapse_whitespace", "concat_label",
    "lower_id", "title_case_spaces",
]
