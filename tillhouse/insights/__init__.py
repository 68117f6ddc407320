"""Sales analytics and predictive models: market baskets, returns, repeat purchases, segmentation and revenue."""
