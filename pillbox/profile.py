"""Site profile: every literal that ties the engine to one shop layout.

The extraction and reporting operators read their markers, keyword lists,
price limits and band edges from a ``SiteProfile`` so that a second shop with
a different layout is a new profile, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    # Root every relative link and image reference is resolved against.
    base_url: str = "https://shop.example"
    # Path markers of the shop's page kinds.
    category_marker: str = "/cat/"
    product_marker: str = "/p/"
    az_marker: str = "/atozmedicine/"
    subcategory_marker: str = "/subcat/"
    # Classes of the elements that hold a product card.
    card_classes: tuple = ("product-item", "product-card")
    currency: str = "PKR"

    # Stored prices outside (price_floor, price_ceiling] are impossible and cleared.
    price_floor: float = 0.0
    price_ceiling: float = 1_000_000.0

    # Price bands of the analytics sheet: (label, exclusive upper bound); the
    # last band has no upper bound.
    price_bands: tuple = (
        ("Under Rs. 100", 100.0),
        ("Rs. 100-500", 500.0),
        ("Rs. 500-1000", 1000.0),
        ("Rs. 1000-5000", 5000.0),
        ("Over Rs. 5000", None),
    )

    # Phrases that mark a product as out of stock on a card, and the two extra
    # phrases the detail page checks.
    stock_out_phrases: tuple = ("out of stock", "not available", "unavailable")
    detail_stock_out_phrases: tuple = ("sold out", "stock finished")

    # Phrases that mark a prescription requirement: basic extractor, product
    # card, and the two extra phrases the detail page checks.
    prescription_phrases_basic: tuple = ("prescription required", "prescription needed", "rx required")
    prescription_phrases_card: tuple = ("prescription", "rx required", "doctor")
    prescription_phrases_detail_extra: tuple = ("doctor's prescription", "prescribed medicine")

    # Medicine filter: keywords in a card's name, and in its category's name.
    medicine_name_keywords: tuple = (
        "tablet", "capsule", "syrup", "injection", "medicine",
        "cream", "drops", "suspension", "powder", "gel",
    )
    medicine_category_keywords: tuple = ("medicine", "health", "pharmaceutical")

    # Dosage form classes, tried in this order, with their keywords.
    dosage_forms: tuple = (
        ("tablet", ("tablet", "tab", "pills")),
        ("capsule", ("capsule", "cap")),
        ("syrup", ("syrup", "liquid", "suspension")),
        ("injection", ("injection", "inj", "vial")),
        ("cream", ("cream", "ointment", "gel")),
        ("drops", ("drops", "eye drops", "ear drops")),
    )

    # Image sources are taken from the first non-empty, non-data: attribute.
    image_attributes: tuple = ("src", "data-src", "data-lazy-src", "data-original")
    # A detail-page image is a product image when its source contains one of these.
    product_image_markers: tuple = ("product", "medicine")

    # Default cap of cards per category (0 = no cap).
    cards_per_category: int = 20


DEFAULT_PROFILE = SiteProfile()
