"""Models trained on silver shipments: delay risk, transit time, cost, segmentation and volume."""
