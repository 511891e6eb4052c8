"""Jobs and reports, organised by business domain.

A function whose first arguments are `(spark, data_dir)` is a job: it reads the input tables, writes any
outputs under `output_dir`, and returns its result. The other functions are DataFrame transformations.
Most jobs have an adjacent `.sql` file of the same name with the equivalent DuckDB query.
"""
