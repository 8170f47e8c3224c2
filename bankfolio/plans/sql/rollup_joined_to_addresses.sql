-- The statistics of the rollup left-joined to parsed addresses.
SELECT * EXCLUDE (accounts) FROM rollup_rows LEFT JOIN addresses USING (customerId)
