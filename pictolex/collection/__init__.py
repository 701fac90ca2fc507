"""Vector collections: warehouse tables with a schema, a primary key and an index."""
