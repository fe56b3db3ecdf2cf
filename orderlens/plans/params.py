"""Standard parameters used when a job is run over a folder of tables.

The period covers the whole span the shop tables hold, with the form's
minute-precision end.  The product list is a run of product ids, as the
picker sends them (text).
"""

from __future__ import annotations

STANDARD_START = "2022-01-01T00:00"
STANDARD_END = "2024-12-31T23:59"
STANDARD_PLATFORMS = "All"
# Product ids 8000000101 to 8000000200, as text.
STANDARD_PRODUCTS: tuple[str, ...] = tuple(str(8000000101 + i) for i in range(100))
STANDARD_BRAND = "BA"
STANDARD_PATTERN = "tint"
# A selection for the picker jobs: every fifth product id from 8000000101 to 8000000596.
STANDARD_SELECTION: tuple[int, ...] = tuple(8000000101 + 5 * i for i in range(100))
# Changes after this time make up the incremental work list.
STANDARD_SINCE = "2024-10-01T00:00"
# The last refresh that a sheet comparison starts from.
STANDARD_PREVIOUS = "2024-12-20T00:00"
# Statuses that an order went through one after another.
STANDARD_SEQUENCE: tuple[str, ...] = ("wc-pending", "wc-on-hold", "wc-completed")
# A forecast starts here, with over a year of orders before it.
STANDARD_FORECAST_START = "2024-12-01T00:00"
