"""Data sources: HTTP and FTP servers, server snapshots, tabular files and manifests."""
