"""Jobs that incrementally update tables from ``shipment_updates`` batches."""
