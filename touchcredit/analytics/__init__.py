"""Reports and audits over journeys, spend and stored credit."""
