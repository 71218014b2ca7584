"""End-to-end batch jobs. Each reads its inputs, writes its outputs and returns a `Report`."""
