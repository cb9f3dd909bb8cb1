"""Journey, attribution, audience and spend analytics that supplement the published marts."""
