"""Statistical models of ledger behaviour, trained and applied with Spark's MLlib."""
