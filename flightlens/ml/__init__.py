"""Features, the four-class delay classifier and the delay regression (Spark MLlib)."""
