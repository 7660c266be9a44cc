"""DataFrame-in, DataFrame-out operators, keyed so one call handles many series, devices, carts or documents."""
