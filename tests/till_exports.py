"""Two synthetic point-of-sale (POS) exports whose expected tables and reports were calculated by hand."""

import os
from pathlib import Path

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,UnitPrice,CustomerID,Country,ProductCategory,Region,"
    "Year,Month,Day,Hour,OrderType,PaymentMode,Discount,Revenue\n"
)

# Six valid lines, followed by six that each fail a validation rule.
INITIAL_BATCH = """\
1001,501,Mouse,2,100,12345,India,Accessories,North,2025,1,15,10,Online,Upi,10,200
1001,502,Cable,1,50,12345,India,Accessories,North,2025,1,15,10,Online,Upi,0,50
1002,501,Mouse Pro,1,110,12345.0,USA,Accessories,West,2025,3,2,23,Offline,Card,5,110
1003,1503,Chip,1,2.5,7,Usa,Electronics,East,2025,1,31,3,Online,Cash,0,2.5
1004,502,Cable,3,50,7,UK,Accessories,South,2025,2,1,0,Online,Card,0,150
1005,502,Cable,2,50,88,Germany,Accessories,South,2025,2,22,,Offline,UPI,0,100
1006,501,Mouse,1,100,NA,India,Accessories,North,2025,1,16,9,Online,Card,0,100
1007,501,Mouse,0,100,7,India,Accessories,North,2025,1,16,9,Online,Card,0,100
1008,501,Mouse,1,100,7,India,Accessories,North,2025,2,30,9,Online,Card,0,100
1009,501,Mouse,1,100,7,India,Accessories,North,2019,12,31,9,Online,Card,0,100
1010,501,Mouse,1,100,7,India,Accessories,North,2025,7,1,9,Online,Card,0,100
1011,501,Mouse,1,100,7,India,Accessories,North,2025,1,16,9,Online,Card,0,
"""

# An update to the first sale: same business key, different attribute values.
CORRECTION = "1001,501,Trackball,5,120,12345,Germany,Electronics,West,2025,1,15,11,Online,Card,0,600\n"
CORRECTED_SALE_ID = "0a555bf63dea988f"


def drop(folder, file_name, records, header=HEADER):
    """Write a CSV file, set its modification time to make it the newest in the folder, and return its path."""
    path = Path(folder, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(header + records, encoding="utf-8", newline="")
    mtime = 1_700_000_000 + 60 * len(list(path.parent.iterdir()))
    os.utime(path, (mtime, mtime))
    return str(path)
