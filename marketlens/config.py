"""Constants of the listings domain: sentinels, weights, labels and headers."""

from __future__ import annotations

# The filter value that means "no filter" in every list criterion ("all").
ALL_SENTINEL = "Tất cả"

# Segment names used when no labels table is supplied (segment id -> name).
DEFAULT_SEGMENT_LABELS = {
    0: "Xe Cũ Giá Rẻ - Km Cao",
    1: "Hạng Sang Cao Cấp",
    2: "Phổ Thông Đại Trà",
    3: "Trung Cao Cấp",
    4: "Xe Mới - Ít Sử Dụng",
}

# Label shown on the detail page for a listing whose segment has no name.
UNLABELLED_SEGMENT = "Chưa phân loại"

# Display headers of exported columns (source column -> header).
EXPORT_HEADERS = {
    "brand": "Hãng",
    "model": "Model",
    "price": "Giá (triệu)",
    "km_driven": "Km đã đi",
    "age": "Tuổi xe",
    "location": "Khu vực",
    "cluster": "Mã nhóm",
    "cluster_name": "Tên nhóm",
    "vehicle_type_display": "Loại xe",
    "engine_capacity_num": "Dung tích",
    "origin_num": "Xuất xứ",
    "description": "Mô tả",
}

DEFAULT_EXPORT_COLUMNS = ("brand", "model", "price", "km_driven", "age", "location", "cluster")

# The three numeric measures of a listing.
MEASURES = ("price", "km_driven", "age")

# Hybrid vector block weights: text, numeric, flags.
TEXT_WEIGHT = 0.35
NUMERIC_WEIGHT = 0.45
FLAG_WEIGHT = 0.20

# The flag that carries triple weight in the flag block.
CRITICAL_FLAG = "xe_chinh_chu"
CRITICAL_FLAG_WEIGHT = 3.0

# Price bands (millions of VND) and mileage bands (km): edges and labels.
PRICE_BAND_EDGES = (0.0, 10.0, 20.0, 30.0, 50.0, 100.0, 500.0)
PRICE_BAND_LABELS = ("<10M", "10-20M", "20-30M", "30-50M", "50-100M", ">100M")
KM_BAND_EDGES = (0.0, 5000.0, 10000.0, 20000.0, 50000.0, 100000.0, 1000000.0)
KM_BAND_LABELS = ("<5K", "5-10K", "10-20K", "20-50K", "50-100K", ">100K")

# Suffixes of the display formats.
PRICE_UNIT = " triệu VNĐ"
KM_UNIT = " km"
AGE_UNIT = " năm"

# Spreadsheet limit: rows per sheet, header included.
XLSX_MAX_ROWS = 1_048_576
