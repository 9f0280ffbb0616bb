"""Business constants of the mart, gathered in one frozen object.

Every rule that compares against a fixed code reads it from here, so a site can change a code
list without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MartConfig:
    """Codes, tolerances and small code maps used by the mart stages."""

    # Order-line types that never reach the mart (compared in upper case).
    excluded_line_types: tuple[str, ...] = ("DISCOUNT", "DISCOUNTAMEND", "PPVADD")
    # Status of a cancelled line; with a change time at or before creation the line is void.
    cancelled_status: str = "CNCLED"
    # Actions that never reach the mart (compared in upper case).
    excluded_actions: tuple[str, ...] = ("MO",)
    # Catalogue product types that are not sales (compared in upper case).
    excluded_product_types: tuple[str, ...] = ("BONUS CREDIT", "CALL USAGE")
    # Business action type that removes a classified line (compared in upper case).
    ignored_action_type: str = "IGNORE"
    # Length of the catalogue id at the start of a priceable unit reference.
    catalogue_prefix_length: int = 5
    # Text used when a value is unknown.
    unknown_value: str = "?"
    # A priceable unit may be created up to this many seconds after its line.
    unit_tolerance_seconds: int = 3
    # A subscription created within this many seconds of its line was added by it.
    subscription_tolerance_seconds: int = 3
    # Product classes whose product key is taken from the latest priceable unit.
    override_classes: tuple[str, ...] = ("type_73", "type_74")
    # Actions that never count as adding a subscription (exact, case-sensitive).
    subscription_exempt_actions: tuple[str, ...] = ("INDIRECT", "VISITEXIST", "UK")
    # Text that stands for a missing service key.
    null_key_text: str = "NULL"
    # Account category whose accounts repair conflicting account numbers (upper case).
    repair_category: str = "RESIDENTIAL"
    # Product class name and the product type it is given to (type compared in upper case).
    product_type_classes: tuple[tuple[str, str], ...] = (
        ("type_73", "PROMO"),
        ("type_74", "ECONOMY PACK"),
        ("type_01", "BROADBAND"),
    )
    # Billing currency code and its display text (exact text match).
    currency_codes: tuple[tuple[str, str], ...] = (
        ("826", "GBP"),
        ("978", "EUR"),
        ("840", "USD"),
    )
    # Pattern of the two text bounds of a run, e.g. 07-Sep-2026 23:59:59.999999.
    bound_format: str = "d-MMM-yyyy HH:mm:ss[.SSSSSS]"


DEFAULT_CONFIG = MartConfig()
