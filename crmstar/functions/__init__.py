"""Row rules and aggregate measures as Spark Column expressions."""
