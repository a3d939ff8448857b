"""Column functions: typed reads of text, shipment metrics, keyword
tokenizers and message rules. All are JVM expressions."""
