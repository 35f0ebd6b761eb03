SELECT DISTINCT shipment.*, base_unit, supplier_weight, supplier_height, supplier_length, supplier_width
FROM single_unit_shipments AS shipment
LEFT JOIN typed_specs AS spec
    ON @folded(spec.sku) = @folded(shipment.sku) AND @folded(spec.uom_code) = @folded(shipment.uom_code)
