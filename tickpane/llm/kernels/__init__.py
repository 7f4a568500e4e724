"""Array algorithms that run inside one task, on input of bounded size."""
