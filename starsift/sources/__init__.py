"""Raw input readers, the keyed table store and file exports."""
