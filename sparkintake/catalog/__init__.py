"""Feed layouts, validation rules and load settings, read from the control tables."""
