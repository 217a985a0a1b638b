"""Small deal tables written to a scratch folder, in the input table layout.

The deals, agents, products and countries are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

EXTRACT_COLUMNS = [
    ("batch_id", pa.int64()),
    ("load_dts", pa.timestamp("us", tz="UTC")),
    ("source_id", pa.int64()),
    ("org_size_label", pa.string()),
    ("owner_name", pa.string()),
    ("lead_acquisition_date", pa.date32()),
    ("product_name", pa.string()),
    ("status_name", pa.string()),
    ("status_sequence", pa.int32()),
    ("stage_name", pa.string()),
    ("stage_sequence", pa.int32()),
    ("deal_value", pa.decimal128(18, 2)),
    ("probability_pct", pa.decimal128(5, 2)),
    ("expected_close_date", pa.date32()),
    ("actual_close_date", pa.date32()),
    ("industry", pa.string()),
    ("country", pa.string()),
]
MEMBER_COLUMNS = [("dimension", pa.string()), ("member_id", pa.int32()), ("label", pa.string()), ("sequence", pa.int32())]

# Edge cases of the row rules: both window ends, every won and lost label,
# probability on bucket and risk edges, fractional gaps, null value, null
# probability, a won label without close date, a close with another status,
# and rows missing owner, status or lead date.
EDGE_CSV = """\
1,Small,Agent A,2024-01-01,SaaS,Closed Won,3,Closing,3,1000.00,100.00,2024-02-01,2024-01-31,Banking,Spain
2,Large,Agent A,2024-01-15,Services,Won,3,Closing,3,2000.00,75.00,2024-02-15,2024-03-01,Energy,Italy
3,Small,Agent B,2024-02-29,SaaS,Closed Deal,3,Closing,3,,90.00,2024-03-10,2024-03-10,Banking,Spain
4,Large,Agent B,2024-02-01,Services,Closed Lost,4,Closing,3,500.00,25.00,2024-02-20,2024-03-01,Energy,Italy
5,Small,Agent B,2024-02-10,Custom Solutions,Lost,4,Proposal,2,400.00,0.00,,2024-02-20,Banking,Spain
6,Small,Agent C,2024-03-01,SaaS,Churned Customer,5,Closing,3,300.00,50.00,2024-04-01,2024-03-15,Energy,Italy
7,Large,Agent C,2024-03-05,SaaS,New,1,Contact,1,100.01,25.50,2024-04-01,,Banking,Spain
8,Small,Agent C,2024-03-06,Services,Qualified,2,Proposal,2,100.01,50.50,2024-05-01,,,
9,Small,Agent A,2024-03-07,SaaS,New,1,Contact,1,700.00,,,,Energy,Italy
10,Large,Agent A,2024-12-31,Services,Closed Won,3,Closing,3,800.00,76.00,2025-01-31,,Banking,Spain
11,Small,Agent B,2024-03-09,SaaS,Disqualified,6,Contact,1,600.00,26.00,2024-04-30,2024-04-01,Energy,Italy
12,Small,Agent A,2023-12-31,SaaS,Won,3,Closing,3,900.00,51.00,2024-01-31,2024-01-20,Banking,Spain
13,Small,,2024-04-01,SaaS,New,1,Contact,1,50.00,10.00,2024-05-01,,Banking,Spain
14,Small,Agent A,2024-04-02,SaaS,,,Contact,1,60.00,10.00,2024-05-01,,Banking,Spain
15,Small,Agent B,,SaaS,New,1,Contact,1,70.00,10.00,2024-05-01,,Banking,Spain
"""


def _value(text: str, typ):
    if text == "":
        return None
    if pa.types.is_date(typ):
        return date.fromisoformat(text)
    if pa.types.is_decimal(typ):
        return Decimal(text)
    if pa.types.is_integer(typ):
        return int(text)
    return text


def edge_rows(batch_id: int = 1, load_dts: datetime = datetime(2024, 6, 1, 12, 0, 0)) -> list[dict]:
    rows = []
    for line in EDGE_CSV.strip().splitlines():
        fields = line.split(",")
        row = {"batch_id": batch_id, "load_dts": load_dts}
        for (name, typ), text in zip(EXTRACT_COLUMNS[2:], fields):
            row[name] = _value(text, typ)
        rows.append(row)
    return rows


def write_tables(folder: str, extract: list[dict], members: list[dict] | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(EXTRACT_COLUMNS)
    table = pa.Table.from_pylist(extract, schema=schema)
    pq.write_table(table, os.path.join(folder, "deal_extract.parquet"))
    mschema = pa.schema(MEMBER_COLUMNS)
    pq.write_table(pa.Table.from_pylist(members or [], schema=mschema), os.path.join(folder, "warehouse_members.parquet"))
    return folder
