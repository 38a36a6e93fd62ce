"""Dispatch planning: the area network, empty taxi rebalancing and ride chaining."""
