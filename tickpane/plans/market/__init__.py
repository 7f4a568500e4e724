"""Reports on prices, trading activity and valuation across markets."""
