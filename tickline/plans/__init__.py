"""Jobs that write tables: layer creation, bronze appends, bulk ingest, model
refresh and incremental upserts, plus their ``(spark, folder)`` entry points."""
