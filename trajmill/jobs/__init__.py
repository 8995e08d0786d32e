"""Job entry points. Each takes a :class:`trajmill.campaign.Campaign`, writes its outputs and returns its results."""
