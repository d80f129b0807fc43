"""``DataFrame -> DataFrame`` transforms; none triggers an action."""
