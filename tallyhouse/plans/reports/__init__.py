"""Business reports on revenue, payments, fulfilment and customers."""
