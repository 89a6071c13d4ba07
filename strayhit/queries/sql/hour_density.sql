SELECT grid_idx, x, bandwidth, density, scaled FROM densities WHERE scope = 'all'
