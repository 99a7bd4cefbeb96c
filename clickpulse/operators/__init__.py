"""DataFrame-to-DataFrame building blocks: de-duplication, pane-based sliding
window counts, per-group top-N, arrival-order scans and heavy-hitter summaries."""
