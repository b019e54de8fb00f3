"""Reports on prices, promotions, stock, reviews and assortment."""
