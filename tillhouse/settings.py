"""Business rules used for validation and modelling."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal
from typing import NamedTuple

# The earliest date allowed in the date dimension.
PLATFORM_LAUNCH = date(2020, 1, 1)


class ShippingRoute(NamedTuple):
    """The carrier, service level and warehouse used for a destination country."""

    shipping_carrier: str
    shipping_service_level: str
    warehouse_location: str


@dataclass(frozen=True)
class BusinessRules:
    """The retailer's rules for sale validation, tax, shipping and payment.

    Sales must be dated from ``launch_date`` to ``today``. Set ``today`` to make validation reproducible
    when rerunning an old load. It defaults to the current date, which advances while a stream is running.

    ``routes`` and ``providers`` match the country and payment mode case-sensitively, so the cleaned
    value ``Usa`` uses the fallback route. Set ``match_case=False`` for case-insensitive matching.
    """

    today: date | None = None
    launch_date: date = PLATFORM_LAUNCH
    tax_rate: Decimal = Decimal("0.05")
    # The carrier, service level and warehouse, by destination country.
    routes: tuple[tuple[str, ShippingRoute], ...] = (
        ("India", ShippingRoute("Blue Dart", "Express", "WH_Mumbai")),
        ("USA", ShippingRoute("FedEx", "Next-Day", "WH_Chicago")),
        ("UK", ShippingRoute("DHL", "Economy", "WH_London")),
    )
    fallback_route: ShippingRoute = ShippingRoute("UPS", "Standard", "WH_Frankfurt")
    # The payment providers, by payment mode.
    providers: tuple[tuple[str, str], ...] = (("Card", "Visa"), ("Upi", "PhonePe"))
    fallback_provider: str = "Cash_On_Delivery"
    match_case: bool = True

    def __post_init__(self) -> None:
        if self.launch_date < PLATFORM_LAUNCH:
            raise ValueError(
                f"The warehouse cannot hold sales before {PLATFORM_LAUNCH}"
            )
        if not 0 <= self.tax_rate <= 1:
            raise ValueError(
                f"The tax rate is a fraction from 0 to 1, not {self.tax_rate}"
            )

    def pinned(self) -> BusinessRules:
        """Return a copy with ``today`` fixed, so all steps of a job use the same date even across midnight."""
        return replace(self, today=self.today or date.today())


# Dataset queries cover a closed trading period, so their results do not depend on the current date.
PERIOD_RULES = BusinessRules(today=date(2025, 6, 30))
