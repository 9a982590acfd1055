"""Create a catalogue and load raw rows into it."""
