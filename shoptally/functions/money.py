"""Order-independent summation of prices.

The rounding error in a plain sum of doubles depends on the partitioning. Over billions of rows it
exceeds a cent, so two correct runs would disagree. Decimal arithmetic avoids this at several times
the cost. Instead, each price is split into three components that are safe to sum as primitives:

* ``bulk``: whole multiples of 2^20, zero for any ordinary price. Doubles add these exactly.
* ``cents``: the remainder in whole cents, as a 64-bit integer.
* ``dust``: the residual below half a cent, zero for a price in whole cents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COMPONENTS = ("bulk", "cents", "dust")
_BULK_UNIT = 2**20


def split_price(price_col: str = "price") -> dict[str, Column]:
    """Split a price column into its three named components. Half cents round away from zero."""
    bulk = f"(rint({price_col} / {_BULK_UNIT}D) * {_BULK_UNIT}D)"
    remainder = f"({price_col} - {bulk})"
    cents = f"try_cast({remainder} * 100D + signum({remainder}) * 0.5D AS bigint)"
    residual = f"{remainder} - {cents} / 100D"
    return {"bulk": F.expr(bulk), "cents": F.expr(cents), "dust": F.expr(residual)}


def sum_price_components(price_col: str = "price") -> list[Column]:
    """Return a sum aggregate for each price component, aliased to the component's name."""
    return [
        F.sum(component).alias(name)
        for name, component in split_price(price_col).items()
    ]


def total() -> Column:
    """Combine the summed components into an unrounded total."""
    return F.expr("bulk + (cents / 100D + dust)")


def exact_decimal_total(bulk_col: str = "bulk", cents_col: str = "cents") -> Column:
    """Combine summed components into an exact decimal total of prices rounded to the cent."""
    return F.expr(
        f"cast(cast({bulk_col} AS decimal(35, 0)) + {cents_col} * 0.01BD AS decimal(38, 2))"
    )
