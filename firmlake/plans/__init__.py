"""The refresh pipeline: landed files to bronze (raw text), silver (typed), gold (indicators) and a database."""
