"""Column expressions: parsing, cleaning, keys and ids.

Everything here returns a ``Column`` built from native Spark functions, so
it runs inside whole-stage code generation. The one exception is the
BLAKE2b series id (:mod:`parlay.functions.ids`), which has no JVM
implementation and is computed once per distinct name.
"""

from parlay.functions.numbers import (
    finite, log_ratio, parse_amount, parse_decimal, parse_integer_text,
)
from parlay.functions.dates import (
    calendar_columns, date_of_epoch_seconds, parse_iso_date, season_of_date,
)
