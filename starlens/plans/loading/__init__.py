"""Read and write JSON exports, CSV star schemas and warehouse tables."""
