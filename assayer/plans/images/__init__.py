"""Jobs on `driver_images`, in-cabin images labelled with the driver's activity."""
