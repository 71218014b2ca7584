"""Converting between graphs and OpenLineage run events, and querying the event log."""
