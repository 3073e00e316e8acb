"""Operations and sales reports computed from cleaned shipments and tracking events."""
