-- Totals of the order summary.
SELECT count(*) AS summary_rows, count(DISTINCT invoice_no) AS distinct_invoices,
       sum(gross_merchandise_sales) AS gross_merchandise_sales, sum(merchandise_cancellation_impact) AS cancellation_impact,
       sum(net_merchandise_value) AS net_merchandise_sales, sum(total_document_value) AS reconciled_source_value,
       count(DISTINCT CASE WHEN document_status = 'Standard Transaction' AND gross_merchandise_sales > 0 THEN invoice_no END)
           AS standard_sales_orders,
       count(DISTINCT CASE WHEN document_status = 'Cancellation' THEN invoice_no END) AS cancellation_documents,
       count(DISTINCT CASE WHEN document_status = 'Inventory Adjustment' THEN invoice_no END)
           AS inventory_adjustment_documents
FROM osum
