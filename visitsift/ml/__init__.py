"""Train, store, register and apply spam networks. Rows stay on executors; only weights and aggregates are collected."""
