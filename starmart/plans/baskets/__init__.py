"""Market basket analysis. A basket is all items sharing an order ID, with no size limit."""
