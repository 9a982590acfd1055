"""Import uploaded media and label files into a catalogue."""
