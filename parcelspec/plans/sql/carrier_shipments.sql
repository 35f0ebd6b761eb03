SELECT 'fedex' AS carrier, * FROM fedex_shipments
UNION ALL SELECT 'ups', * EXCLUDE (dims_source) FROM ups_shipments
UNION ALL SELECT 'usps', * FROM usps_shipments
