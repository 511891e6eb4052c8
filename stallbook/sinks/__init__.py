"""Output sinks for keyed Parquet tables, published reports and rejected rows."""
