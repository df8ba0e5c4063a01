"""Currency conversion to US dollars at fixed rates, exactly in decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed conversion rates to US dollars, matched exactly against the stored code.
USD_RATES = {"USD": "1.0", "INR": "0.012", "EUR": "1.08", "GBP": "1.27"}

_RATE_TYPE = "decimal(10,6)"
_AMOUNT_TYPE = "decimal(30,2)"


def usd_rate(currency: Column, rates: dict[str, str] | None = None) -> Column:
    """The rate for ``currency`` as a decimal, null when the code is unknown or null."""
    rates = USD_RATES if rates is None else rates
    lookup = F.create_map(*[x for code, rate in rates.items() for x in (F.lit(code), F.lit(rate).cast(_RATE_TYPE))])
    return F.when(currency.isNotNull(), F.try_element_at(lookup, currency))


def convert_to_usd(amount: Column, currency: Column, rates: dict[str, str] | None = None) -> Column:
    """``amount`` times its rate (1.0 when unknown), rounded half-up to cents, as a double.

    Amounts are taken as decimals with two places, so the product and the
    rounding are exact. Null and NaN amounts give null.
    """
    rate = F.coalesce(usd_rate(currency, rates), F.lit("1.0").cast(_RATE_TYPE))
    exact = F.round(amount.cast(_AMOUNT_TYPE) * rate, 2)
    return F.when(amount.isNotNull() & ~F.isnan(amount), exact.cast("double"))
