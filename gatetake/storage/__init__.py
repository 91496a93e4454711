"""Read and write tables and files on shared storage."""
