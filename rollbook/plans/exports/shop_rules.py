"""UDFs for the school shop. Also serves as a template for files passed to ``--rules`` and ``--functions``."""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType

from rollbook.operators.user_functions import add_derived, keep_rows
from rollbook.session import register_module_by_value

register_module_by_value(__name__)

_MONEY_TYPE = pa.decimal128(18, 2)


def _parse_cents_and_units(
    total: pa.Array, quantity: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return order totals in cents, unit counts and a validity mask. Invalid rows default to 0 cents and 1 unit."""
    is_valid_total = pc.match_substring_regex(total, r"^-?[0-9]{1,9}(\.[0-9]{1,2})?$")
    is_valid_quantity = pc.and_(
        pc.match_substring_regex(quantity, "^[0-9]{1,9}$"),
        pc.match_substring_regex(quantity, "[1-9]"),
    )
    is_valid = pc.and_(is_valid_total, is_valid_quantity).fill_null(False)
    cents = pc.multiply(
        pc.if_else(is_valid, total, "0").cast(_MONEY_TYPE), Decimal(100)
    ).cast(pa.int64())
    units = pc.if_else(is_valid, quantity, "1").cast(pa.int64())
    return cents.to_numpy(), units.to_numpy(), is_valid.to_numpy(zero_copy_only=False)


def _cents_to_decimal(cents: pa.Array) -> pa.Array:
    return pc.multiply(cents.cast(pa.decimal128(19, 0)), Decimal("0.01")).cast(
        _MONEY_TYPE
    )


@F.arrow_udf(BooleanType())
def has_buyer(email: pa.Array) -> pa.Array:
    return email.is_valid()


@F.arrow_udf(DecimalType(18, 2))
def unit_price(total: pa.Array, quantity: pa.Array) -> pa.Array:
    """Divide ``total`` by ``quantity`` exactly and round to cents, half away from zero. Null if either is invalid."""
    cents, units, is_valid = _parse_cents_and_units(total, quantity)
    return _cents_to_decimal(
        pa.array(
            np.sign(cents) * ((2 * np.abs(cents) + units) // (2 * units)),
            mask=~is_valid,
        )
    )


@F.arrow_udtf(
    returnType="school_id bigint, ProductName string, price decimal(18, 2), units bigint"
)
class PricedUnits:
    """Allocate each order's total across its units in whole cents: 10.00 for three gives one at 3.34 and two at 3.33."""

    def eval(self, orders: pa.RecordBatch) -> Iterator[pa.Table]:
        cents, units, is_valid = _parse_cents_and_units(
            orders["TotalAmount"], orders["Quantity"]
        )
        base_price, remainder = np.divmod(cents, units)
        for price, count in (
            (base_price, units - remainder),
            (base_price + 1, remainder),
        ):
            columns = [
                orders["school_key"],
                orders["ProductName"],
                _cents_to_decimal(pa.array(price)),
                pa.array(count),
            ]
            yield pa.table(
                columns, ["school_id", "ProductName", "price", "units"]
            ).filter(is_valid & (count > 0))


STEPS = [
    keep_rows(has_buyer, "Buyer_Email"),
    add_derived("Unit_Price", unit_price, "Total_Amount", "Quantity"),
]
FUNCTIONS = {"has_buyer": has_buyer, "priced_units": PricedUnits}
