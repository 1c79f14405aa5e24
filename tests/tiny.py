"""A tiny set of delivered files written by the tests themselves.

All names, ids and values are made up for the tests. The set has both
channels, two store header layouts (one with a byte-order mark and a
``Channel`` column), a quoted field spanning lines, CRLF line ends, a short
record, repeated and NULL ``row_id`` values, and an update that moves a row
to another order day, emptying the day it left.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

COLS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "product_id", "category", "sub_category", "product_name",
    "sales", "quantity", "discount", "channel",
]


def web_row(row_id, order_id, order_date, sales="10.00", customer="C-1", name="Ada Stone", ship="05/01/2018", mode="First Class"):
    vals = {c: None for c in COLS}
    vals.update(
        row_id=row_id, order_id=order_id, order_date=order_date, ship_date=ship, ship_mode=mode,
        customer_id=customer, customer_name=name, segment="Consumer", country=" canada ", city="Town ",
        state="North", postal_code="01234", product_id="P-1", category="Toys", sub_category="Cars",
        product_name="Car, red", sales=sales, quantity="1", discount="0", channel="web",
    )
    return vals


HEADER_A = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount"
HEADER_B = "﻿Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer Name,Customer ID,Segment,Country,City,State,Postal Code,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Channel"

STORE_A = [
    HEADER_A + "\r",
    '10,S-1,08/01/2018,09/01/2018,Same Day,C-2,Bo Lind,Corporate,France,Paris,IDF,75001,P-2,Home,Lamps,"Lamp ""XL"", white",20.50,1,0\r',
    '11,S-2,3/1/2018,4/1/2018,Same Day,C-2,Bo Lind,Corporate,France,Paris,IDF,75001,P-3,Home,Lamps,"Lamp\r',
    'two lines",n/a,1,0\r',
    "12,S-3,03/01/2018\r",
    "\r",
]

STORE_B = [
    HEADER_B,
    "1,O-1,09/01/2018,10/01/2018,Second Class,Ada Stone,C-1,Consumer, CANADA ,Town,North,01234,P-1,Toys,Cars,Car red,11.00,1,0,app",
    ",O-9,10/01/2018,11/01/2018,Second Class,Cy Moor,C-3,Home Office,Germany,Bonn,NRW,53111,,Toys,Cars,Bus,NaN,2,0,web",
]


def write(folder: str) -> str:
    """Write deliveries, order_lines and feed_lines for four files into ``folder``."""
    deliveries = [
        (1, "webshop/orders_1.csv", "webshop", dt.datetime(2018, 1, 5, 10, 0)),
        (2, "store/orders_2.csv", "store", dt.datetime(2018, 1, 6, 10, 0)),
        (3, "webshop/orders_3.csv", "webshop", dt.datetime(2018, 1, 7, 10, 0)),
        (4, "store/orders_4.csv", "store", dt.datetime(2018, 1, 11, 10, 0)),
    ]
    pq.write_table(
        pa.table({
            "delivery_id": pa.array([d[0] for d in deliveries], pa.int64()),
            "file_name": [d[1] for d in deliveries],
            "channel": [d[2] for d in deliveries],
            "delivered_at": pa.array([d[3] for d in deliveries], pa.timestamp("us")),
        }),
        f"{folder}/deliveries.parquet",
    )
    web = [
        (1, web_row(1, "O-1", "01/01/2018")),
        (1, web_row(1, "O-1", "01/01/2018")),
        (1, web_row(2, "O-1", "01/01/2018", sales="-5")),
        (1, web_row(3, "O-2", "02/01/2018", customer="C-2", name="Bo  Lind")),
        (1, web_row(None, "O-3", "30/02/2018")),
        (3, web_row(3, "O-2", "04/01/2018", customer="C-2", name="Bo  Lind", mode="Same Day")),
        (3, web_row(4, "", " 5/1/2018", sales=" 7.5 ")),
        (3, web_row(None, "O-4", "2018-01-06")),
    ]
    cols = {c: [r[c] for _, r in web] for c in COLS}
    cols["row_id"] = pa.array(cols["row_id"], pa.int64())
    cols["delivery_id"] = pa.array([d for d, _ in web], pa.int64())
    pq.write_table(pa.table(cols), f"{folder}/order_lines.parquet")
    feed = [(2, i + 1, line) for i, line in enumerate(STORE_A)] + [(4, i + 1, line) for i, line in enumerate(STORE_B)]
    pq.write_table(
        pa.table({
            "delivery_id": pa.array([f[0] for f in feed], pa.int64()),
            "line_no": pa.array([f[1] for f in feed], pa.int32()),
            "line": [f[2] for f in feed],
        }),
        f"{folder}/feed_lines.parquet",
    )
    return folder
