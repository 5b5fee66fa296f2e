"""Report rendering. Figures are represented as rows of shapes and rendered to HTML and PDF by Spark expressions."""
