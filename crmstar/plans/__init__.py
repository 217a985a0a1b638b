"""The deal view, the reports and the batch jobs built from the operators."""
