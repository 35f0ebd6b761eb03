SELECT * FROM shipment_costs WHERE cost < estimated_cost AND estimated_cost <> 0
