"""Storage layer: warehouse tables and the cluster's scratch directory."""
