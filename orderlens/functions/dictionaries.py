"""Code dictionaries used by the reports.  Callers may pass their own.

Two dictionaries exist and disagree on purpose: the channel dictionary
labels every sales-channel code in the channel order report, and the
platform dictionary groups a few codes into the platforms of the product
order report.  Both are kept exactly as the shop uses them.
"""

from __future__ import annotations

# Sales-channel code (as text) -> channel label; any other code, or NULL, is 'Undefined!'.
# Codes 38 and 39 share one label.
CHANNEL_LABELS: dict[str, str] = {
    "0": "Customer", "5": "Marketing", "7": "Wholesaler", "10": "ShopeeBbia",
    "11": "ShopeeBbiaMarketing", "13": "Missing", "14": "Lotte", "15": "LotteMarketing",
    "16": "Sendo", "17": "SendoMarketing", "18": "Eglips", "19": "EglipsMarketing",
    "20": "Lazada", "21": "LazadaMarketing", "22": "EglipsWholesaler", "24": "ShopeeEglips",
    "25": "ShopeeEglipsMarketing", "26": "LazadaEglips", "27": "LazadaEglipsMarketing",
    "28": "Robins", "29": "RobinsMarketing", "30": "Watsons", "31": "WatsonsMarketing",
    "32": "WholesalerActsone", "33": "WholesalerJnain", "34": "BeautyBox",
    "35": "BeautyBoxMarketing", "36": "Tiki", "37": "TikiMarketing", "38": "ShopeeC2CMarketing",
    "39": "ShopeeC2CMarketing", "40": "LazadaC2C", "41": "LazadaC2CMarketing", "42": "TikiEglips",
    "43": "TikiEglipsMT", "44": "Sociolla", "45": "SociollaMT", "46": "Bbiavn", "47": "BbiavnMT",
    "48": "Mixsoon", "49": "MixsoonMT", "50": "Guardian", "51": "GuardianMT",
    "52": "Shopee Mixsoon", "53": "Shopee Mixsoon MT", "54": "Lazada Mixsoon",
    "55": "Lazada Mixsoon MT", "56": "Tiki Mixsoon", "57": "Tiki Mixsoon MT", "58": "Tiktok",
    "59": "Tiktok MT", "60": "Tiktok Mixsoon", "61": "Tiktok Mixsoon MT",
}
UNDEFINED_CHANNEL = "Undefined!"

# Sales-channel code (as text) -> platform label of the product order report; other codes give NULL.
PLATFORM_LABELS: dict[str, str] = {
    "0": "Website", "46": "Website", "48": "Website", "10": "Shopee", "20": "Lazada",
    "36": "Tiki", "58": "TikTok",
}

# Platform groups offered by the report form, as comma-separated codes.
PLATFORM_GROUPS: dict[str, str] = {
    "All": "0, 10, 20, 36, 46, 48, 58",
    "Shopee": "10",
    "Lazada": "20",
    "Tiki": "36",
    "TikTok": "58",
    "Website": "0, 46, 48",
}

# Brands of the report form -> SKU prefixes.  Only upper-case 'BA' has the 'BBA' alias.
BRAND_PREFIXES: dict[str, tuple[str, ...]] = {
    "BA": ("BA", "BBA"),
}
FORM_BRANDS: tuple[str, ...] = ("BA", "EG", "MS")

# Order statuses that no report counts (NULL status is excluded as well).
EXCLUDED_STATUSES: tuple[str, ...] = ("trash", "wc-cancelled")

# Post type of an order, and of a refund of an order.
ORDER_POST_TYPE = "shop_order"
REFUND_POST_TYPE = "shop_order_refund"

# Attribute keys the reports pivot into columns: meta_key -> column name.
REPORT_ATTRIBUTE_KEYS: tuple[tuple[str, str], ...] = (
    ("_billing_phone", "phone_number"),
    ("_shipping_first_name", "name"),
    ("_order_total", "total_order"),
)
