SELECT tracking_number, fulfillment_number AS shipper_reference, height AS package_height,
    length AS package_length, width AS package_width, weight AS billed_weight, cost AS net_charge
FROM shipment_costs LEFT JOIN modal_boxes USING (sku, uom_code)
