"""The medallion layers: bronze (raw), silver (clean) and gold (window averages)."""
