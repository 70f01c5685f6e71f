"""Jobs that read a folder of shop tables and compose the operators."""
