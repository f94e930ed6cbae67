"""A hand-made eight-row catalogue (made up for the tests) with known answers.

Row 5's description is two spaces; row 7 repeats row 2 under another id; row 6
has no vehicle type and no capacity.
"""

ROWS = [
    (0, "Honda", "SH Mode", 60.0, 10000.0, 2.0, "Quận 1", 3, "Tay ga", 125, 1, "Xe chính chủ, máy êm", 1, True),
    (1, "Honda", "SH 150i", 100.0, 5000.0, 1.0, "Quận 3", 1, "Tay ga", 150, 2, "Xe nhập, máy êm", 1, False),
    (2, "Honda", "Vision", 30.0, 20000.0, 3.0, "Quận 1", 2, "Tay ga", 110, 1, None, 0, True),
    (3, "Honda", "Wave", 10.0, 100000.0, 12.0, "Gò Vấp", 0, "Xe số", 110, 1, "Xe cũ giá rẻ", 0, False),
    (4, "Yamaha", "Sirius", 8.5, 50000.0, 9.0, "Gò Vấp", 0, "Xe số", 110, 1, "giá rẻ, chính chủ", 1, False),
    (5, "Yamaha", "Exciter", 35.0, 0.0, 0.0, "Thủ Đức", 4, "Tay côn", 150, 1, "  ", 0, True),
    (6, "Ducati", "Monster", 520.0, 8000.0, 4.0, "Quận 1", 1, None, None, 2, "Xe nhập", 0, False),
    (7, "Honda", "Vision", 30.0, 20000.0, 3.0, "Quận 1", 2, "Tay ga", 110, 1, None, 0, True),
]

SCHEMA = (
    "listing_id long, brand string, model string, price double, km_driven double, age double, "
    "location string, cluster int, vehicle_type_display string, engine_capacity_num int, origin_num int, "
    "description string, xe_chinh_chu int, has_warranty boolean"
)


def tiny(spark):
    return spark.createDataFrame(ROWS, SCHEMA)
