"""Independent DuckDB statements of the invoice jobs, over the raw ``invoices`` view."""

INVOICE_CLEAN_EXPORT_SQL = """
SELECT InvoiceNo, StockCode, coalesce(Description, 'Unknown Product') AS ProductDescription, Quantity, UnitPrice,
       Quantity * UnitPrice AS TotalAmount, Country
FROM invoices WHERE Quantity > 0 AND UnitPrice > 0
"""

VALIDATED_COPY_SQL = "SELECT * FROM invoices"
