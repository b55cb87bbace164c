"""The relational table definition: the exchange's column types and the key."""

from tidemark.schema import TICK_FIELDS
from tidemark.sources.jdbc import create_table_ddl


def test_keyed_table_ddl():
    ddl = create_table_ddl("ticks")
    assert ddl.startswith("CREATE TABLE ticks (")
    assert "product_id VARCHAR(10) NOT NULL" in ddl and "trade_id INT NOT NULL" in ddl
    assert "time DATETIME(6)" in ddl and "price FLOAT" in ddl and "sequence BIGINT" in ddl
    assert ddl.endswith("PRIMARY KEY (product_id, trade_id))")
    positions = [ddl.index(f" {f} ") if f != "type" else ddl.index("(type ") for f in TICK_FIELDS]
    assert positions == sorted(positions)
