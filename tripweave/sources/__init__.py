"""Sources and sinks: text files, station exports, topics, stored tables and registered schemas."""
