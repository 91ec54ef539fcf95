"""Reading and writing stored tables, and the layouts they are declared with."""
